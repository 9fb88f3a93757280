-- HTML links to use cases and accounts.
SELECT use_case_id,
       '<a href="https://crm.example.net/usecase/' || CAST(use_case_id AS VARCHAR) || '/view" target="_blank">' || name || '</a>' AS use_case_url,
       '<a href="https://crm.example.net/account/' || CAST(account_id AS VARCHAR) || '/view" target="_blank">' || account_name || '</a>' AS account_url
FROM use_cases
