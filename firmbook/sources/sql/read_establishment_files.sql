SELECT * FROM {{delivered estabelecimento}}
