-- Season points, entries and wins per driver id over results with a known race and driver.
SELECT CAST(r.seriesId AS BIGINT) AS series_id, CAST(r.year AS INTEGER) AS year, CAST(x.driverId AS BIGINT) AS driver_id,
       sum(x.points) AS points, count(*) AS entries, count(*) FILTER (WHERE x.positionOrder = 1) AS wins
FROM results x
JOIN races r ON r.raceId = x.raceId
JOIN drivers d ON d.driverId = x.driverId
GROUP BY r.seriesId, r.year, x.driverId
