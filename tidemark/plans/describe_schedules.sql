WITH s AS (SELECT DISTINCT ON (server_name, schedule_id) * FROM job_schedules),
bits(bit, day_name) AS (VALUES (1, 'Sunday'), (2, 'Monday'), (4, 'Tuesday'), (8, 'Wednesday'), (16, 'Thursday'), (32, 'Friday'), (64, 'Saturday')),
wk AS (SELECT s.server_name, s.schedule_id, string_agg(b.day_name, ', ' ORDER BY b.bit) AS days
       FROM s LEFT JOIN bits b ON (s.freq_interval & b.bit) <> 0 GROUP BY 1, 2)
SELECT s.server_name, s.schedule_id,
  CASE s.freq_type
    WHEN 1 THEN 'Once' WHEN 64 THEN 'StartUp' WHEN 128 THEN 'Idle'
    WHEN 4 THEN CASE WHEN s.freq_interval = 1 THEN 'Daily' ELSE 'Every ' || CAST(s.freq_interval AS VARCHAR) || ' days' END
    WHEN 8 THEN CASE WHEN s.freq_recurrence_factor = 0 THEN NULL ELSE coalesce(wk.days, '') ||
      CASE WHEN s.freq_recurrence_factor = 1 THEN '; weekly' ELSE '; every ' || CAST(s.freq_recurrence_factor AS VARCHAR) || ' weeks' END END
    WHEN 16 THEN 'On day ' || CAST(s.freq_interval AS VARCHAR) || ' of every ' ||
      CASE s.freq_recurrence_factor WHEN 1 THEN 'month' WHEN 2 THEN 'second month' WHEN 3 THEN 'third month' ELSE CAST(s.freq_recurrence_factor AS VARCHAR) || 'th month' END
    WHEN 32 THEN CASE WHEN s.freq_recurrence_factor = 0 THEN NULL ELSE
      (CASE s.freq_relative_interval WHEN 1 THEN 'First' WHEN 2 THEN 'Second' WHEN 4 THEN 'Third' WHEN 8 THEN 'Fourth' WHEN 16 THEN 'Last' END) || ' ' ||
      (CASE s.freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday'
         WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' WHEN 8 THEN 'Day' WHEN 9 THEN 'Weekday' WHEN 10 THEN 'Weekend' END) ||
      CASE WHEN s.freq_recurrence_factor = 1 THEN '; monthly' ELSE '; every ' || CAST(s.freq_recurrence_factor AS VARCHAR) || ' months' END END
  END AS recurrence
FROM s JOIN wk ON wk.server_name = s.server_name AND wk.schedule_id = s.schedule_id
