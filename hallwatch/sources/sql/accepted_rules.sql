-- The accepted lines of the proposed rule files.
SELECT * FROM ${load_rule_files} WHERE accepted
