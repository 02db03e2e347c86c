WITH toks AS (SELECT post_id, list_filter(regexp_split_to_array(lower(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(post, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|</?[a-z!][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', '' || chr(160) || ''), '&copy;', '©'), '&middot;', '·'), '&amp;', '&')), '[^0-9a-z#+_]+'), lambda x: x <> '') AS t FROM tagged_posts)
SELECT post_id, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS token
FROM toks
