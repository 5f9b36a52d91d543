SELECT report_id, death_day, count(*) AS deaths,
       count(*) FILTER (entered_at::DATE > death_day + 30) AS entered_late
FROM deaths JOIN members USING (id) WHERE date_death IS NOT NULL GROUP BY ALL
