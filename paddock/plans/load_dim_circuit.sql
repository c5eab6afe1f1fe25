-- The circuit dimension.
SELECT * FROM dim_circuit
