-- uses: dedup_first_wins
WITH cleaned AS (
    SELECT neighborhood, key_hash,
        list_transform(
            [address, property_type, deal_date, parcel, floor],
            lambda t: nullif(regexp_replace(
                regexp_replace(t, '[\x{200E}\x{200F}]', '', 'g'),
                '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
            ), '')
        ) AS texts,
        list_transform(
            [area_sqm, rooms, price, year_built, price_per_sqm, building_floors],
            lambda t: regexp_replace(t, '[,₪\x{200E}\x{200F}\t-\r\x1c-\x1f\x85\pZ]', '', 'g')
        ) AS numbers
    FROM dedup_first_wins
), parsed AS (
    SELECT *,
        list_transform(numbers[:2], lambda t: CASE
            WHEN regexp_full_match(t, '\d{1,12}(\.\d+)?') THEN nullif(t::DOUBLE, 0)
        END) AS decimals,
        list_transform(numbers[3:], lambda t: CASE
            WHEN regexp_full_match(t, '\d{1,12}(\.0)?') THEN nullif(t::BIGINT, 0)
        END) AS wholes,
        CASE WHEN regexp_full_match(texts[4], '\d{1,9}-\d{1,9}-\d{1,9}')
            THEN string_split(texts[4], '-')::BIGINT[]
        END AS parts
    FROM cleaned
)
SELECT neighborhood, key_hash, texts[1] AS address, decimals[1] AS area_sqm,
    CASE WHEN regexp_full_match(texts[3], '\d\d/\d\d/(19|20)\d\d')
        THEN try_strptime(texts[3], '%d/%m/%Y')::DATE
    END AS deal_date,
    wholes[1] AS price,
    CASE WHEN parts[1] > 0 THEN parts[1] END AS block,
    CASE WHEN parts[1] > 0 THEN parts[2] END AS lot,
    CASE WHEN parts[1] > 0 THEN parts[3] END AS unit,
    texts[2] AS property_type, decimals[2] AS rooms,
    CASE
        WHEN texts[5] = 'קרקע' THEN 0
        WHEN regexp_full_match(texts[5], '-?\d{1,3}') THEN texts[5]::INTEGER
    END AS floor,
    wholes[2] AS year_built, wholes[3] AS price_per_sqm, wholes[4] AS building_floors
FROM parsed
