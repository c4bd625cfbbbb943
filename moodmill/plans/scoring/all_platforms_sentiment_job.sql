SELECT * FROM scored_records
