-- The phone list of the establishment row in scope.
SELECT [
    {ddd: {{shown slot.area}}, numero: {{shown slot.number}}, is_fax: slot.is_fax}
    FOR slot IN [
        {area: ddd1, number: telefone1, is_fax: false},
        {area: ddd2, number: telefone2, is_fax: false},
        {area: ddd_fax, number: fax, is_fax: true}
    ]
    IF coalesce(slot.area, slot.number) IS NOT NULL
]
