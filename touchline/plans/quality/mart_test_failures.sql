SELECT * FROM {raw_matches | staged | sides | broken_mart_rows}
