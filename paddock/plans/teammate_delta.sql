-- Every ordered pair of teammates' results in a race, with the finishing difference.

  SELECT a.result_id, b.result_id AS result_id_teammate, a.driver_key, a.race_key, a.year, a.round,
         a.forename, a.surname, a.constructor_name, a.position_order,
         b.driver_key AS driver_key_teammate, b.position_order AS position_order_teammate,
         b.position_order - a.position_order AS teammate_finish_delta
  FROM results_wide a
  JOIN results_wide b
    ON a.race_key = b.race_key AND a.constructor_key = b.constructor_key AND a.driver_key <> b.driver_key
  WHERE a.status_key IS NOT NULL AND b.status_key IS NOT NULL
