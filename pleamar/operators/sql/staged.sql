-- The staged files cut into lines and fields, their faults, and the rows of the valid ones.
lines AS (
    SELECT *, string_split(line_text, ',') AS fields,
        line_no = min(line_no) OVER (PARTITION BY run_id) AS is_header
    FROM (
        SELECT feed_id, run_id, unnest(parts) AS line_text, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM staged_files)
    )
    WHERE line_text <> ''
),
headers AS (
    SELECT run_id, line_no AS header_no, fields AS header,
        len(list_intersect(fields, [
            'fecha', 'dolar_oficial', 'dolar_paralelo', 'brecha_dolar_oficial_paralelo',
            'base_monetaria', 'reservas_internacionales', 'base_monetaria_dividida_reservas',
            'circulacion_monetaria', 'depositos', 'cuentas_corrientes',
            'tasa_adelantos_cuenta_corriente', 'cajas_ahorro', 'plazos_fijos',
            'tasa_depositos_30_dias', 'prestamos', 'tasa_prestamos_personales',
            'porc_prestamos_vs_depositos', 'merval', 'merval_usd'
        ])) = len(fields) AS header_fits
    FROM lines WHERE is_header
),
cells AS (
    SELECT feed_id, run_id, line_no, generate_subscripts(fields, 1) AS place,
        unnest(header) AS column_name, nullif(unnest(fields), '') AS cell
    FROM lines JOIN headers USING (run_id)
    WHERE header_fits AND NOT is_header AND len(fields) = len(header)
),
faults AS (
    SELECT run_id, header_no AS line_no, 'bad_header' AS reason, NULL AS column_name
    FROM headers WHERE NOT header_fits
    UNION ALL
    SELECT run_id, line_no, 'field_count', NULL FROM lines JOIN headers USING (run_id)
    WHERE header_fits AND len(fields) <> len(header)
    UNION ALL
    SELECT run_id, line_no, if(column_name = 'fecha', 'bad_date', 'bad_number'), column_name
    FROM cells
    WHERE cell IS NOT NULL AND NOT if(
        column_name = 'fecha',
        regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') AND TRY_CAST(cell AS DATE) IS NOT NULL,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    QUALIFY place = min(place) OVER (PARTITION BY run_id, line_no)
),
staged_rows AS (
    SELECT feed_id, run_id, TRY_CAST(fecha AS DATE) AS fecha,
        TRY_CAST(COLUMNS(* EXCLUDE (feed_id, run_id, line_no, fecha)) AS DOUBLE)
    FROM (
        PIVOT (SELECT * FROM cells ANTI JOIN faults USING (run_id))
        ON column_name IN (fecha, $measures) USING max(cell) GROUP BY feed_id, run_id, line_no
    )
)
