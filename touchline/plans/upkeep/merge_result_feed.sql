SELECT * FROM {raw_matches | merged_with_feed}
