-- Every response once, with the reason why it is faulty, and the records of its body.
bodies AS (
    SELECT DISTINCT ON (payload_id) *,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
            THEN json_extract(body, '$[*]') END END AS items
    FROM payloads
),
shapes AS (
    SELECT *, flatten([json_keys(item) FOR item IN items]) AS keys,
        items IS NOT NULL
            AND len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
            AS is_records
    FROM bodies
),
record_texts AS (
    SELECT payload_id, record_no,
        item ->> ('/' || date_key) AS date_text, item ->> ('/' || value_key) AS value_text
    FROM (
        SELECT payload_id, unnest(items) AS item, generate_subscripts(items, 1) AS record_no,
            date_key, value_key
        FROM (SELECT *, keys[1] AS date_key, [k FOR k IN keys IF k <> keys[1]][1] AS value_key
              FROM shapes WHERE is_records)
    )
),
records AS MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?')
            THEN TRY_CAST(date_text AS DATE) END AS fecha,
        CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(value_text AS DOUBLE) END AS valor
    FROM record_texts
),
responses AS MATERIALIZED (
    SELECT payload_id, feed_id, run_id, code, http_status,
        CASE
            WHEN NOT is_records THEN 'not_records'
            WHEN len(list_distinct(keys)) <> 2 THEN 'field_count'
            WHEN payload_id IN (SELECT payload_id FROM records
                                WHERE date_text IS NOT NULL AND fecha IS NULL) THEN 'bad_date'
            WHEN payload_id IN (SELECT payload_id FROM records
                                WHERE value_text IS NOT NULL AND valor IS NULL) THEN 'bad_value'
        END AS reason
    FROM shapes
)
