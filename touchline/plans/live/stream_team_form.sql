SELECT * EXCLUDE (form_rank) FROM {result_feed | standing_updates | staged | sides | form}
