SELECT coalesce(display_name, '') || chr(9) || coalesce(CAST(views AS VARCHAR), '') AS line
FROM (SELECT display_name, views FROM site_users
      ORDER BY views DESC NULLS LAST, id ASC NULLS LAST, display_name ASC NULLS LAST LIMIT 100)
