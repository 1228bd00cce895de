SELECT * FROM ${build_catalog} WHERE province = 'ha noi'
