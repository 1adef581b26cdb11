-- uses: vetted_payloads
SELECT fetch_id, feed, run_id, city, reason FROM vetted_payloads WHERE reason IS NOT NULL
