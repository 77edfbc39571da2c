-- Age of each publication's newest non-future article.
SELECT publication, max(published_at) AS newest,
       (epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(max(published_at))) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(max(published_at))) / 3600000000.0 < 24 THEN 'fresh'
            WHEN (epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(max(published_at))) / 3600000000.0 < 168 THEN 'recent'
            ELSE 'stale' END AS badge,
       (epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(max(published_at))) / 3600000000.0 <= 24 AS passed
FROM news_articles WHERE published_at <= TIMESTAMP '2026-01-05 00:00:00' GROUP BY publication
