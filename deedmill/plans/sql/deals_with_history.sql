-- uses: history_entries
SELECT * EXCLUDE (date_borrowed, by_date_rule, by_pair_rule) FROM history_entries WHERE by_date_rule
