-- uses: login_sessions
WITH closed AS (
    SELECT * FROM login_sessions WHERE duration_us > 0
), moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY host ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT host, unnest([started_at, ended_at]) AS moment FROM closed)
), levels AS (
    SELECT
        m.host, moment, epoch_us(next_moment) - epoch_us(moment) AS length, count(*) AS n_open,
        count(*) FILTER (started_at = moment) AS n_started
    FROM moments m JOIN closed c ON c.host = m.host AND started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT
    host, sum(n_started)::BIGINT AS n_sessions, max(n_open) AS peak,
    first(moment ORDER BY n_open DESC, moment) AS peak_at, sum(length)::BIGINT AS occupied_us
FROM levels
GROUP BY host
