WITH summed AS (
    SELECT app_id, count(*) AS offer_count, max(offer_amt) AS offer_amt,
        max(product_tier) FILTER (rnk_lastoffer = 1) AS product_tier
    FROM offers
    WHERE app_id IS NOT NULL
    GROUP BY app_id
), tidied AS (
    SELECT *, trim(nullif(regexp_extract(lower(product_tier), '[^0-9]+'), ''), ' ') AS letters,
        letters.replace(' - ', '-').replace(' -', '').replace('tier', '').replace('-', ' ').rtrim(' ') AS words
    FROM summed
)
SELECT * EXCLUDE (letters, words),
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(words, ' ')], ' ') AS standardized_product_tier
FROM tidied
