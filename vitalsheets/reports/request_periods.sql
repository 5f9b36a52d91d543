WITH
-- include reports/settled_requests.sql
SELECT request_id, period_start, period_finish, start_state, finish_state,
       if(period_finish < period_start, 0, period_finish - period_start + 1)::INT AS period_days
FROM requests
