SELECT * FROM {result_feed | standing_updates | staged | sides | standings}
