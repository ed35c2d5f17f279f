SELECT * FROM {raw_matches | staged | sides | form}
