-- Trips per (departure, arrival) pair.
SELECT departure, arrival, count(*) AS n FROM trips GROUP BY departure, arrival
