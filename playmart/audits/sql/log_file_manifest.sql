-- uses: judged_lines, loaded_events
SELECT file_path, count(*) AS n_lines, count(*) - count(j.line_text) AS n_blank,
       count(j.reason) AS n_bad, count(e.delivered_at) AS n_good,
       count(*) FILTER (epoch_ms(e.ts) < e.delivered_at - INTERVAL 48 HOURS) AS n_late,
       min(e.ts) AS min_ts, max(e.ts) AS max_ts
FROM log_lines
LEFT JOIN judged_lines j USING (file_path, line_no)
LEFT JOIN loaded_events e USING (file_path, line_no)
GROUP BY ALL
