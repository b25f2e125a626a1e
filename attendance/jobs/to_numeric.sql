WITH e AS (SELECT DISTINCT * FROM appointment_exports)
SELECT id_cita, CAST(CASE WHEN edad IN ('No disponible', '[Sin Descripción]', '#VALUE!') THEN NULL ELSE edad END AS DOUBLE) AS edad, CAST(CASE WHEN codigo_profesion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE codigo_profesion END AS DOUBLE) AS codigo_profesion FROM e
