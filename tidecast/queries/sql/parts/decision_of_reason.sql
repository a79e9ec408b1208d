CASE WHEN reason = 'canary_healthy' THEN 'promote' WHEN reason LIKE '%regression' THEN 'rollback'
     ELSE 'hold' END
