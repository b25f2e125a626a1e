WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, id_paciente, fecha_cita FROM a WHERE id_paciente IS NOT NULL AND fecha_cita BETWEEN DATE '2024-09-10' AND DATE '2025-09-11'
