-- The whole current CRM.
SELECT user_id, prosthesis_id, client_name, email, country, updated_at FROM crm_users
