SELECT feed_id, fecha, strftime(fecha, '%Y-%m-%d') AS fecha_text, $measures FROM panel_target
