-- The built-in taxonomy: each lower-case title with its domain.
SELECT domain, unnest(roles) AS role_key
FROM (VALUES
    ('Finance & Business', ['accountant', 'business analyst', 'consultant', 'product manager']),
    ('Data & Tech', ['data analyst', 'software engineer', 'ux designer']),
    ('Healthcare', ['doctor', 'nurse']),
    ('Engineering & Maintenance', ['civil engineer', 'electrician', 'mechanic', 'plumber']),
    ('Legal & Compliance', ['lawyer']),
    ('Marketing & Creative', ['marketing specialist', 'graphic designer']),
    ('HR & Support', ['hr specialist', 'customer support']),
    ('Education', ['teacher']),
    ('Sales', ['sales manager'])
) AS taxonomy(domain, roles)
