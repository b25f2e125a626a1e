WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, CASE WHEN no_show = 'SI' THEN 1 ELSE 0 END AS no_show_binary FROM a
