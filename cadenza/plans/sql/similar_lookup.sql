-- First ten stored neighbours of tracks played live.
SELECT item_id, similar_item_id, score, rank FROM served_similar
WHERE rank <= 10 AND item_id IN (SELECT item_id FROM live_plays)
