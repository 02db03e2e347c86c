SELECT display_name, reputation FROM site_users
ORDER BY reputation DESC NULLS LAST, id ASC NULLS LAST, display_name ASC NULLS LAST
LIMIT 100
