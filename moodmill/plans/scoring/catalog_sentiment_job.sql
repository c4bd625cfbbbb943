SELECT * EXCLUDE (platform) FROM scored_records WHERE platform = 'twitter'
