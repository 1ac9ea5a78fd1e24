-- Typed canonical listing columns over the raw capture table `listing_rows` (DuckDB
-- dialect): numbers parsed by the plain-decimal rule, missing text markers as NULL.
WITH raw AS (
    SELECT
        row_id,
        listing_id,
        scraped_at,
        trim(price_aprox_usd, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS price_t,
        trim(surface_covered_in_m2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS covered_t,
        trim(surface_total_in_m2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS total_t,
        trim(floor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS floor_t,
        trim(rooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS rooms_t,
        trim(expenses, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS expenses_t,
        barrio,
        property_type
    FROM listing_rows
),
typed AS (
    SELECT
        row_id,
        listing_id,
        scraped_at,
        CASE WHEN regexp_full_match(price_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(price_t AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(covered_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(covered_t AS DOUBLE) END AS surface_covered,
        CASE WHEN regexp_full_match(total_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(total_t AS DOUBLE) END AS surface_total,
        CASE WHEN regexp_full_match(floor_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(floor_t AS DOUBLE) END AS floor,
        CASE WHEN regexp_full_match(rooms_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(rooms_t AS DOUBLE) END AS rooms,
        CASE WHEN regexp_full_match(expenses_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(expenses_t AS DOUBLE) END AS expenses,
        CASE WHEN barrio = '' OR barrio IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
             THEN NULL ELSE barrio END AS neighborhood,
        CASE WHEN property_type = '' OR property_type IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
             THEN NULL ELSE property_type END AS property_type
    FROM raw
)
SELECT * FROM typed
