-- The qualifying fact.
SELECT * FROM fact_qualifying
