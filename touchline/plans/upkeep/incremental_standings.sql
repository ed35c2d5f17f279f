SELECT *, league IN (SELECT league FROM {result_feed | latest_updates}) AS rebuilt
FROM {raw_matches | merged_with_feed | staged | sides | standings}
