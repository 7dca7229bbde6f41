-- uses: parsed_checkpoints
SELECT neighborhood, file_name, stamp, counter, count(*) OVER (PARTITION BY neighborhood) AS files
FROM parsed_checkpoints
QUALIFY file_name = max(file_name) OVER (PARTITION BY neighborhood)
