-- Result rows where any cell, as text, contains the null token.
SELECT * FROM results
WHERE coalesce(contains(CAST(resultId AS VARCHAR), '\N'), false)
   OR coalesce(contains(CAST(raceId AS VARCHAR), '\N'), false)
   OR coalesce(contains(CAST(driverId AS VARCHAR), '\N'), false)
   OR coalesce(contains(CAST(constructorId AS VARCHAR), '\N'), false)
   OR coalesce(contains(number, '\N'), false)
   OR coalesce(contains(CAST(grid AS VARCHAR), '\N'), false)
   OR coalesce(contains(position, '\N'), false)
   OR coalesce(contains(positionText, '\N'), false)
   OR coalesce(contains(CAST(positionOrder AS VARCHAR), '\N'), false)
   OR coalesce(contains(CAST(points AS VARCHAR), '\N'), false)
   OR coalesce(contains(CAST(laps AS VARCHAR), '\N'), false)
   OR coalesce(contains(time, '\N'), false)
   OR coalesce(contains(milliseconds, '\N'), false)
   OR coalesce(contains(fastestLap, '\N'), false)
   OR coalesce(contains(rank, '\N'), false)
   OR coalesce(contains(fastestLapTime, '\N'), false)
   OR coalesce(contains(fastestLapSpeed, '\N'), false)
   OR coalesce(contains(CAST(statusId AS VARCHAR), '\N'), false)
