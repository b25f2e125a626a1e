SELECT col AS "column", val AS value, count(*) AS n FROM (SELECT
     CASE WHEN especialidad_medica IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE especialidad_medica END AS especialidad_medica,
     CASE WHEN ubicacion IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE ubicacion END AS ubicacion,
     CASE WHEN canal IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE canal END AS canal,
     CASE WHEN garante IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE garante END AS garante,
     CASE WHEN distrito IN ('[Sin Descripción]', '#VALUE!') THEN NULL ELSE distrito END AS distrito
   FROM (SELECT DISTINCT * FROM appointments)) UNPIVOT (val FOR col IN (especialidad_medica, ubicacion, canal, garante, distrito)) GROUP BY col, val
