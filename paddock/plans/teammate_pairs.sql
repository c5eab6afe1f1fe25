-- Every pair of teammates in every race, once, with both finishing orders.
SELECT a.race_key, a.constructor_key, a.result_id AS result_a_id, b.result_id AS result_b_id,
       a.driver_key AS driver_a_key, b.driver_key AS driver_b_key,
       a.position_order AS position_a, b.position_order AS position_b
FROM fact_rows a
JOIN fact_rows b
  ON a.race_key = b.race_key AND a.constructor_key = b.constructor_key AND a.driver_key < b.driver_key
