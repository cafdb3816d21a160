-- Landed history pages flattened to one text row per record
SELECT e.page_id, CAST(t.i AS INTEGER) AS position,
       e.l[t.i + 1].id AS id, e.l[t.i + 1].maker.id AS maker_id, e.l[t.i + 1].taker.id AS taker_id,
       e.l[t.i + 1].market.id AS market_id, e.l[t.i + 1].side AS side, e.l[t.i + 1].size AS size,
       e.l[t.i + 1].price AS price, e.l[t.i + 1]."timestamp" AS ts_text
FROM (SELECT page_id, data.enrichedOrderFilleds AS l FROM history_pages
      WHERE data.enrichedOrderFilleds IS NOT NULL) e, range(len(e.l)) t(i)
