WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CASE WHEN canal IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE canal END AS canal, CASE WHEN no_show IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE no_show END AS no_show, CASE WHEN edad IN ('[Sin Descripción]', '#VALUE!', 'No disponible') THEN NULL ELSE edad END AS edad, CASE WHEN especialidad_medica IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE especialidad_medica END AS especialidad_medica, CASE WHEN ubicacion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE ubicacion END AS ubicacion, CASE WHEN codigo_profesion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE codigo_profesion END AS codigo_profesion, CASE WHEN garante IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE garante END AS garante, CASE WHEN distrito IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE distrito END AS distrito FROM a
