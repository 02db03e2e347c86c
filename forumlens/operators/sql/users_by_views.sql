SELECT id, display_name, views FROM site_users
ORDER BY views DESC NULLS LAST, id ASC NULLS LAST, display_name ASC NULLS LAST
