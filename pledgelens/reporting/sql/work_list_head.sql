-- uses: work_list
SELECT priority, appraisal_id, parcel_id, canton, property_type, level, currency, balance, failed_rules, owners,
    count(*) FILTER (level = 'UNRELIABLE') OVER () AS scheduled_unreliable,
        count(*) FILTER (level = 'REVIEW') OVER () AS scheduled_review
FROM work_list WHERE scheduled QUALIFY priority <= 10
