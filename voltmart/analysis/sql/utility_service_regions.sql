WITH RECURSIVE listings AS (
    SELECT DISTINCT electric_utility, vehicles, trim(piece, ' ') AS utility_name
    FROM (SELECT electric_utility, count(*) AS vehicles, unnest(string_split(electric_utility, '|')) AS piece
          FROM ev_registrations WHERE state = 'WA' GROUP BY electric_utility)
    WHERE trim(piece, ' ') <> ''),
links AS (SELECT DISTINCT a.utility_name AS one, b.utility_name AS other FROM listings a JOIN listings b USING (electric_utility)),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one),
regions AS (SELECT one AS utility_name, min(other) AS region_name, count(*) AS region_size FROM reached GROUP BY one),
totals AS (
    SELECT region_name, sum(vehicles)::BIGINT AS region_registrations
    FROM (SELECT DISTINCT region_name, electric_utility, vehicles FROM listings JOIN regions USING (utility_name))
    GROUP BY region_name)
SELECT utility_name, region_name, region_size, sum(vehicles)::BIGINT AS registration_count, region_registrations
FROM listings JOIN regions USING (utility_name) JOIN totals USING (region_name)
GROUP BY ALL
