SELECT DISTINCT fecha_cita AS as_of, CASE WHEN dayofweek(fecha_cita) = 6 THEN fecha_cita + 2 ELSE fecha_cita + 1 END AS fecha_gestion, fecha_cita - 365 AS fecha_relacion FROM appointments WHERE fecha_cita IS NOT NULL
