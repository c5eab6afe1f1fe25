-- Career statistics matched to drivers by normalised name; only unique matches are used.
WITH careers AS (
  SELECT DISTINCT * FROM driver_careers
),
keyed AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(Driver), '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'),
                                 '[\p{Z}\x{0009}-\x{000D}\x{0085}]+', ' ', 'g')) AS k
  FROM careers
),
per_name AS (
  SELECT k, count(*) AS n_careers, any_value(Championships) AS championships, any_value(Race_Wins) AS race_wins,
         any_value(Podiums) AS podiums, any_value(Win_Rate) AS win_rate, any_value(Podium_Rate) AS podium_rate
  FROM keyed WHERE k IS NOT NULL GROUP BY k
),
drivers_keyed AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(forename || ' ' || surname), '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'),
                                 '[\p{Z}\x{0009}-\x{000D}\x{0085}]+', ' ', 'g')) AS k
  FROM dim_driver
),
namesakes AS (SELECT k, count(*) AS n_drivers FROM drivers_keyed WHERE k IS NOT NULL GROUP BY k)
SELECT d.driver_key, d.driver_id, d.forename, d.surname,
       CASE WHEN p.n_careers IS NULL THEN 'unmatched'
            WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN 'matched'
            ELSE 'ambiguous' END AS match_status,
       CASE WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN p.championships END AS championships,
       CASE WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN p.race_wins END AS race_wins,
       CASE WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN p.podiums END AS podiums,
       CASE WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN p.win_rate END AS win_rate,
       CASE WHEN p.n_careers = 1 AND s.n_drivers = 1 THEN p.podium_rate END AS podium_rate
FROM drivers_keyed d
LEFT JOIN namesakes s ON s.k = d.k
LEFT JOIN per_name p ON p.k = d.k
