SELECT DISTINCT n_solic, CASE WHEN contains(lower(nota), 'prev') OR contains(lower(nota), 'chequeo') OR contains(lower(nota), '*eps*') THEN 'PREVENTIVO' ELSE 'AMBULATORIO' END AS tipo_cita FROM booking_notes
