SELECT * EXCLUDE (__START_AT, __END_AT, tie, ends_at, is_kept, revenue, employees, tier, full_billing, full_shipping)
    REPLACE (
        strip_title(Name) AS Name, strip(Type) AS Type, strip(AccountSource) AS AccountSource,
        strip(Industry) AS Industry, strip(Website) AS Website, strip(Phone) AS Phone, strip(Fax) AS Fax,
        strip(BillingStreet) AS BillingStreet, strip(ShippingStreet) AS ShippingStreet,
        strip_title(BillingCity) AS BillingCity, strip_title(ShippingCity) AS ShippingCity,
        strip_title(BillingState) AS BillingState, strip_title(ShippingState) AS ShippingState,
        strip_title(BillingCountry) AS BillingCountry, strip_title(ShippingCountry) AS ShippingCountry,
        strip_upper(BillingPostalCode) AS BillingPostalCode, strip_upper(ShippingPostalCode) AS ShippingPostalCode,
        revenue AS AnnualRevenue, employees AS NumberOfEmployees),
    tier AS account_tier, full_billing AS has_complete_billing_address,
    full_shipping AS has_complete_shipping_address,
    floor(epoch(TIMESTAMP '2024-02-01 12:00:00' - CreatedDate::TIMESTAMP) / 86400)::INT AS days_since_creation,
    (DATE '2024-02-01' - LastActivityDate)::INT AS days_since_last_activity,
    TIMESTAMPTZ '2024-02-01 12:00:00' AS silver_processed_at
FROM account_versions
WHERE __END_AT IS NULL AND is_kept
    AND NOT EXISTS (FROM bronze_account WHERE __END_AT IS NULL AND clean_id(Id) IS NULL)
