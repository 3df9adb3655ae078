WITH makes AS (
    SELECT make, count(*) AS vehicle_count, 50 * count(*) >= sum(count(*)) OVER () AS trusted
    FROM stg_vehicles
    WHERE make <> ''
    GROUP BY make
),
-- DuckDB measures edits in bytes, so each character in use is first given a one-byte stand-in.
spelled AS (
    SELECT *, array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(make, '')], '') AS letters
    FROM (SELECT *, (SELECT list_distinct(string_split(string_agg(make, ''), '')) FROM makes) AS alphabet FROM makes)
)
SELECT DISTINCT ON (rare.make)
    rare.make, rare.vehicle_count, known.make AS suggested_make,
    levenshtein(rare.letters, known.letters)::INTEGER AS edit_distance
FROM spelled rare
LEFT JOIN spelled known ON known.trusted AND levenshtein(rare.letters, known.letters) <= 2
WHERE NOT rare.trusted
ORDER BY edit_distance, known.vehicle_count DESC, known.make
