-- Typed usage records, once for each label of their type.
-- uses: typed_usage, typed_usage_types
SELECT *, coalesce(regexp_matches(usage_type, '[sS][mM][sS]'), false) AS is_sms,
       coalesce(regexp_matches(usage_type, '[cC][aA][lL][lL]'), false) AS is_call
FROM typed_usage LEFT JOIN typed_usage_types USING (usage_event_type_id)
