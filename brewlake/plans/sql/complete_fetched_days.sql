-- Follows the paging rules: "feed_report" has each feed's verdict, "records" the published records.
, asked AS (
  SELECT d.run_date, f.feed FROM (SELECT DISTINCT run_date FROM brewery_pages) d
  JOIN (SELECT feed, min(run_date) AS first FROM brewery_pages GROUP BY feed) f ON d.run_date >= f.first
),
source AS (
  SELECT a.run_date, a.feed, max(r.run_date) AS source_date
  FROM asked a JOIN feed_report r ON r.feed = a.feed AND r.run_date <= a.run_date AND r.verdict = 'ok'
  GROUP BY ALL
)
SELECT s.run_date, s.feed, s.source_date, r.* EXCLUDE (run_date, feed, page, element)
FROM source s JOIN records r ON r.feed = s.feed AND r.run_date = s.source_date
