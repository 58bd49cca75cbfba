-- Updating the mart step by step must give what a full build gives.
SELECT month_date, crime_category, incident_count, resolved_count,
    total_stations, avg_occupancy_pct, has_bank_holiday
FROM {{mart_safety_overview}}
