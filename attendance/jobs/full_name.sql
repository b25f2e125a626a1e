SELECT DISTINCT codigo_cliente, trim(nombre, ' ') || ' ' || trim(apellido1, ' ') AS nombre FROM patients
