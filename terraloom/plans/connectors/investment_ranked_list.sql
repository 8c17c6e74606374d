SELECT row_number() OVER (
        ORDER BY recipient_projects DESC, recipient DESC NULLS LAST, obs_year DESC NULLS LAST, file_path, record_no
    ) AS list_no,
    recipient_iso3, recipient_projects, recipient, obs_year, title, flow, usd_current
FROM (
    SELECT *, count(project_id) OVER (PARTITION BY recipient_iso3) AS recipient_projects
    FROM {{investment_projects}} WHERE recipient_iso3 IS NOT NULL
)
