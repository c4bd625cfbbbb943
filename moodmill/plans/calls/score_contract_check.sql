SELECT call_id, sentiment, score,
    CASE WHEN sentiment IS NULL THEN 'no_label'
        WHEN sentiment NOT IN ('positif', 'negatif', 'netral') THEN 'bad_label'
        WHEN score IS NULL THEN 'no_score'
        WHEN score NOT BETWEEN -1 AND 1 THEN 'out_of_range'
        WHEN (sentiment = 'netral') != (score BETWEEN -0.2 AND 0.2) THEN 'band_mismatch'
        ELSE 'ok' END AS finding
FROM answers WHERE is_extracted
