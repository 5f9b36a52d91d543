SELECT pid, max(COLUMNS('_[1-5]$')), count(*) AS cause_rows, max(entered_at) AS last_entered_at
FROM cause_cells GROUP BY pid
