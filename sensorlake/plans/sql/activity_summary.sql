SELECT count(*) AS candidates,
    count(*) FILTER (state = 'active') AS active,
    count(*) FILTER (state = 'inactive') AS inactive,
    count(*) FILTER (state = 'not_accessible') AS not_accessible
FROM ${channel_activity}
