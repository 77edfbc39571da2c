-- Payload titles mentioning a recall or defect.
SELECT id, fetched_at, title FROM post_payloads WHERE regexp_matches(title, '(?i)recall|defect')
