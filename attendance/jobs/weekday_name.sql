WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id_cita, ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][isodow(fecha_cita)] AS cita_day_of_week FROM a
