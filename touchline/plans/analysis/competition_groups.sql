SELECT * FROM {raw_matches | linked_groups}
