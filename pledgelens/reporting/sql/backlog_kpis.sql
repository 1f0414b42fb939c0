-- uses: work_list
SELECT count(*) FILTER (w.scheduled) AS scheduled, count(*) FILTER (NOT w.scheduled) AS pending,
    count(*) FILTER (w.scheduled AND level = 'UNRELIABLE') AS scheduled_unreliable,
    (SELECT CAST(setting_value AS BIGINT) FROM run_settings WHERE setting_name = 'monthly_capacity') AS capacity,
    count(*) / (SELECT CAST(setting_value AS BIGINT) FROM run_settings
        WHERE setting_name = 'monthly_capacity') AS months_of_load
FROM work_list w
