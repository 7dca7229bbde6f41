-- Every record below a header, with missing values as null.
-- uses: csv_lines
SELECT r.file_path, r.modified_at, r.city, r.neighborhood, r.line_num, r.line, h.texts AS header,
    CASE
        WHEN r.is_unclosed THEN 'unclosed_quote'
        WHEN len(r.texts) > len(h.texts) THEN 'too_many_fields'
    END AS rejection,
    list_transform(r.texts, lambda t: CASE WHEN t NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN t END) AS texts
FROM csv_lines r JOIN csv_lines h ON r.file_path = h.file_path AND h.line_num = 1
WHERE r.line_num > 1
