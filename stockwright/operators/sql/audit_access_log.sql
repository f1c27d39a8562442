WITH
-- include: _verdicts
SELECT seq, role_name, action_name, object_name, verdict FROM verdicts
