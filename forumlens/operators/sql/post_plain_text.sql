SELECT post_id, replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(post, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|</?[a-z!][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', '' || chr(160) || ''), '&copy;', '©'), '&middot;', '·'), '&amp;', '&') AS plain FROM tagged_posts
